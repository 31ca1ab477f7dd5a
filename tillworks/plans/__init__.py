"""Member order line tables and sales reports."""
