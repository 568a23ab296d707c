"""Models built on the feature tables. Each is trained on earlier deliveries and scores later ones."""
