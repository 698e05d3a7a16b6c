"""Column expressions shared by the jobs: text tokenising and formatting, addresses."""
