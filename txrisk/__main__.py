from txrisk.cli import main

main()
