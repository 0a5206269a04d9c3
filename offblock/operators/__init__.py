"""DataFrame transformations for cleaning, joining, encoding and computing statistics."""
