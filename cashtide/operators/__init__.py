"""DataFrame transformations: cleaning, validation, flows, liquidity and rankings."""
