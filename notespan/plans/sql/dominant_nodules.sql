SELECT * FROM largest_nodules
