"""Column expressions shared by the jobs: topics, payloads, naming and time."""
