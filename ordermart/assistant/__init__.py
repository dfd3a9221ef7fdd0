"""Jobs that process logs and uploads from the chat assistant that queries the tables."""
