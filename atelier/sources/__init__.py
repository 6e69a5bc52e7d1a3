"""Reading, conforming and writing the shop tables."""
