"""Shipment delay analytics and delay-risk scoring on Apache Spark."""

__version__ = "0.1.0"
