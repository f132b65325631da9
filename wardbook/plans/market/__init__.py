"""Market reports: price levels, trends, supply and sellers."""
