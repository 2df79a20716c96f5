"""Medallion data lake built from landed JSON responses: bronze history, silver current listings and gold marts."""
