"""Ad lifecycle: current state, price history, renewals and time on market."""
