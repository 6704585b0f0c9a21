"""Report recipients and email generation. Messages are written to an outbox, never sent."""
