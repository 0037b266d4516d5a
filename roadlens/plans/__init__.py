"""Jobs that read the stored tables, run an analysis and write its outputs."""
