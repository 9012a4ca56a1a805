"""Ready jobs over the project's tables; each takes a session and a data folder."""
