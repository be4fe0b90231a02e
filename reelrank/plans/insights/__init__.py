"""Analytical reports on genres, individual movies and audiences that help explain the rankings."""
