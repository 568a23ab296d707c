"""Delivery-, batch- and payment-level features, with one module per source."""
