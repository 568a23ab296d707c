"""Point-in-time features that aggregate shopper, region or store activity before a given timestamp."""
