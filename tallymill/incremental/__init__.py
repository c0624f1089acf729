"""Scheduled incremental jobs that merge newly arrived files into a stored table.

Results do not depend on how rows are split across loads or on the order of the loads.
"""
