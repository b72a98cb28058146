"""DataFrame operators over posts and topic records."""
