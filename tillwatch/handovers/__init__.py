"""Graph analysis of delivery handovers between shoppers."""
