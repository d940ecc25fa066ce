"""Job plans: each function takes a session and a table root and returns the job's DataFrame."""
