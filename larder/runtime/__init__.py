"""How jobs use the cluster: sessions, size limits, scratch space and caching."""
