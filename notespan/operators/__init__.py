"""DataFrame transformations for findings extraction and for handling data skew."""
