"""File I/O for deliveries, the landing zone, the table store and scratch space.

Paths may be any URI that the cluster's Hadoop configuration can resolve.
"""
