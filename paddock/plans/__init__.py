"""Jobs: loading drops, marts, analyses and audits."""
