"""Readers and writers: topic tables, broker topics, commit logs and list stores."""
