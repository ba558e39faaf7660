"""Pipelines that chain several streaming and batch jobs under one root folder."""
