"""Inventory per warehouse and SKU: the movement ledger, stock counts, and discrepancies between them."""
