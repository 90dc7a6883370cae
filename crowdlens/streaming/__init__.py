"""Triggered incremental streams (``availableNow``) over the medallion tables.

Each run processes everything appended since the last run and stops;
checkpoints are kept between runs so nothing is read twice, and a full
refresh moves sink and checkpoint to a new generation together.
"""
