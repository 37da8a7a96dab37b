"""DataFrame transformations for keyed logs with arbitrary key and payload columns."""
