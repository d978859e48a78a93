"""Relational building blocks: versioned lookups, as-of rates, running balances."""
