"""Document delivery to the receiver and collection of its responses."""
