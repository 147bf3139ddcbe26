"""Jobs: each function reads an archive folder and returns (or writes) one result table."""
