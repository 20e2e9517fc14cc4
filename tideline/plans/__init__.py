"""Jobs for both studies. They take DataFrames, settings and output paths."""
