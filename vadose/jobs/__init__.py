"""End-to-end batch jobs that write to an output folder and can resume after an interruption."""
