"""Built-in routes for tagged records."""

from signalyard.operators.routing import Route

# The grace period after midnight is one minute for container logs and ten for everything else.
ROUTES = (Route("docker", "docker.**", wait_s=60), Route("data", "**", wait_s=600))
