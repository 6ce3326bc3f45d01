"""Jobs for cache maintenance and call log analysis."""
