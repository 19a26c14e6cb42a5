"""Batch jobs that read sources, apply plans and publish to an output folder.

Every job can be safely interrupted at any point and rerun.
"""
