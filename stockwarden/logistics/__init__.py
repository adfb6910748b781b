"""Inbound logistics: shipment milestones, carrier performance and consignment groups."""
