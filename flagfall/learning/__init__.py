"""Machine learning models built on the fact table. Each is trained on earlier trips and evaluated on later ones."""
