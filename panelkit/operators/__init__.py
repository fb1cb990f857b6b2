"""DataFrame transformations. They perform no file I/O other than checkpointing."""
