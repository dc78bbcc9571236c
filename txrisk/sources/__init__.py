"""Readers and writers for the CSV history, the message topic and the data stores."""
