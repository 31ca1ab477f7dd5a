"""Member, product and reseller analyses over the labelled order lines."""
