"""Backup of a main site to its standby, recovery points, and failover."""
