"""Table-level operators: CNV and coverage tables, the sample report, rollups, trends and analyses."""
