"""The two financial marts: daily restaurant settlements and monthly courier payouts."""
