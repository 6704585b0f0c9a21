"""Unit release status and compliance trends by week, plant and item."""
