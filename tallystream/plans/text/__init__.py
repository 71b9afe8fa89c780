"""Line, token and word analysis of text files."""
