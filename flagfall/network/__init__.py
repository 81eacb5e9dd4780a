"""Graph analytics with zones as nodes and trips as edges.

Trips are aggregated into edges once. Subsequent iterations are joins over those edges, so their
cost depends on the number of zones rather than the number of trips.
"""
