"""DataFrame transformations that build the four warehouse tables and their upstream datasets."""
