"""Readers for the page archive, mailbox export, snapshot history and agent
table, each with its declared schema."""
