"""DataFrame-to-DataFrame operators over claims, feeds, logs and messages."""
