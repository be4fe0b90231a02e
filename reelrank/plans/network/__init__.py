"""Analysis of the bipartite graph of users and the movies they rate."""
