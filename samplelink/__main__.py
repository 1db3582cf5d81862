from samplelink.cli import main

main()
