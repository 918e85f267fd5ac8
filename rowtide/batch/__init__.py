"""Multi-step batch workflows that read, write and commit data for any table spec."""
