"""Models trained on sales before a cutoff date and evaluated on sales from that date onward."""
