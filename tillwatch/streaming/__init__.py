"""Structured Streaming jobs that incrementally process the source directories.

Each job processes the files that have arrived since its last run and then stops; its checkpoint is stored alongside
its target. Labels, clawbacks and deliveries can arrive months late and must still be counted. The feature streams
therefore have no watermark. The alert streams use one to evict state, but route late rows around it to correct their
output tables.
"""
