"""Deal book processing: sampling, checks, amendments, positions, settlement and compression."""
