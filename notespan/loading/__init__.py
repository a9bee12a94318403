"""Jobs that build and incrementally update findings tables."""
