"""Where data comes from: feed descriptions, raw drops, the feed archive and SQL tables over them."""
