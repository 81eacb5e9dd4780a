"""Business reports. Averages are always computed over trips, never over a mart's pre-aggregated averages.

Each report consists of a DataFrame transformation and an entry point that applies it to an extract or a warehouse.
"""
