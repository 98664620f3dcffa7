"""End-to-end plans: named reports over a data folder, and the task jobs."""
