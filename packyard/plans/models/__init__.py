"""Models for purchase planning, trained on historical deliveries and consumption."""
