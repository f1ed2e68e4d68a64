"""Raw table readers and warehouse table storage."""
