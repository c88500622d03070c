"""Call trees and service links from trace spans."""
