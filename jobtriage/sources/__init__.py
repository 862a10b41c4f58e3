"""Source table readers and output storage."""
