"""Ledger plans: pure DataFrame transforms for the marts, reports and checks."""
