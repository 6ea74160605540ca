"""Column expressions shared by the operators for numbers, timestamps, payloads and chat messages."""
